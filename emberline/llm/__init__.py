"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and pack.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Throughout the package, null
text is treated as empty, words are delimited by ASCII whitespace, and columns added by an operator
overwrite input columns of the same name.
"""

from emberline.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
