"""Prepare text corpora for language model training: filter, deduplicate, archive and pack."""

from stowkeep.workers import register_pickle_by_value

register_pickle_by_value(__name__)
