import sys

from tallyard.cli import main

sys.exit(main())
