"""Prepare text corpora for language-model training: filter, deduplicate, mix, pack and shard.

The operators work on two kinds of tables. Documents have `doc_id` and `text`, and some operators
also read `lang` and `source`. Embeddings have `vec_id`, `embedding` and `label`. Operators that
add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
