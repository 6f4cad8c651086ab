"""The folder of tables that tests of whole jobs read."""

import os

DATA = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
