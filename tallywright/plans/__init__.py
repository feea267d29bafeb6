"""Jobs that build, validate and publish releases and exports."""
