import sys

from wattyard.cli import main

sys.exit(main())
