"""Document quality filtering using rules with certified cutoffs and a co-trained classifier."""
