import sys

from tremorlake.cli import main

sys.exit(main())
