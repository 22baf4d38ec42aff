"""Operations that prepare a text corpus for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the landed corpus tables. Functions that run in
Python workers travel with the job, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
