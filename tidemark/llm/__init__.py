"""Jobs that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies the operators to stored tables. Nothing else in the
library imports this subpackage.
"""
