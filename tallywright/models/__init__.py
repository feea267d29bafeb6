"""Small statistical models built on the marts. Each stores its fitted parameters as plain tables."""
