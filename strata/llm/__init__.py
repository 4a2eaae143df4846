"""Jobs that prepare text corpora for language-model training, from fingerprints to packed sequences."""
