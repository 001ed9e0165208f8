"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `warc` | Write indexed web archives and read selected records |
| `language`, `quality`, `toxicity` | Train a classifier and score every document |
| `lines`, `substrings` | Deduplicate text that appears in an earlier document |
| `jaccard`, `embeddings` | Cluster near duplicates by word overlap or embedding similarity |
| `bpe`, `packing` | Encode and decode token ids, and pack training sequences |
| `queries` | Run these operators on a directory of tables |

Documents are rows with an integer `doc_id` and a `text`. Other columns may have any names, but an
operator's output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
