import sys

from shelfproof.cli import main

sys.exit(main())
