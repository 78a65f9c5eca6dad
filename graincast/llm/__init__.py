"""Text corpus preparation for LLM training. Nothing else in the library imports this package.

``url_filter``       allowlist and blocklist rules for hosts and paths
``language_id``      language identification
``quality``          quality scoring from document statistics
``toxicity``         toxicity scoring, trained with weak supervision
``exact_dedup``      exact deduplication using an index of active content hashes
``near_dedup``       near-duplicate removal using SimHash
``substring_dedup``  deduplication of long passages that appear in an earlier document
``decontamination``  benchmark contamination detection, tolerant of small edits
``importance``       importance sampling of documents that resemble a target
``mixing``           upsampling and downsampling sources to target weights
``sharding``         grouping similar documents into shards of equal byte size
``chat``             formatting conversations as training text with a loss mask
``hard_negatives``   mining triplets for contrastive training from labelled embeddings
``queries``          entry points that run each step on a data directory with production parameters

Documents are rows with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
