"""Text corpus preprocessing for language model training.

=================  ===============================================================================
`decontamination`  Finds test items in documents: BM25 with block-max WAND, then word overlap
`tokens`           Counts and splits byte-level BPE tokens, merged rank by rank in ragged arrays
`simhash`          Groups near-duplicates using an index of fingerprint bytes
`language`         Detects a page's language from its text, markup, domain suffix and host
`toxicity`         Scores toxicity with a subsequence-kernel support vector machine
`neighbours`       Searches embeddings using a permutation index
`url_filter`       Applies allow and block rules using hashed host and path expressions
`training_files`   Writes token ID matrices packed with best-fit decreasing
`packing`          Packs chunks into sequences using cutting-stock column generation
`personal_data`    Detects and masks PII (addresses and accounts) by expanding anchors
=================  ===============================================================================

`jobs` applies each module to the tables in a data folder. Nothing else in pinglake imports this
package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
