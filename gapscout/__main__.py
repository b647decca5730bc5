import sys

from gapscout.cli import main

sys.exit(main())
