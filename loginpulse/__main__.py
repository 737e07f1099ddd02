import sys

from loginpulse.cli import main

sys.exit(main())
