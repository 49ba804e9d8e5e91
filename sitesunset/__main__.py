import sys

from sitesunset.cli import main

sys.exit(main())
