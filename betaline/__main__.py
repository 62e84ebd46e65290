import sys

from betaline.cli import main

sys.exit(main())
