"""Operations for preparing text corpora for language-model training."""

import playtrail
from pyspark.cloudpickle import register_pickle_by_value

# Send functions that run on executors with their code, so that the package
# need not be installed there.
register_pickle_by_value(playtrail)
