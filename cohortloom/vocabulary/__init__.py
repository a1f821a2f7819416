"""Vocabularies of ordered recode rules, and the curation reports used to maintain them."""
