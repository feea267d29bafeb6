import sys

from tallywright.cli import main

sys.exit(main())
