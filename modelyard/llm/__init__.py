"""Text corpus preprocessing for language model training.

Filtering:       language_id (with gru), quality_rules, quality_classifier (with crf, line_features)
Scoring:         language_model (with vocabulary, ngram_trie, elias_fano)
Deduplication:   fingerprints, simhash (with components), substring_dedup (with tile_routing,
                 suffix_automaton)
Model input:     bpe (with prefix_merges), packing (with packing_plan), chat
Model storage:   saved_models
Shared helpers:  texts, arrays, parcels, staging, digests
End-to-end jobs: jobs, jobs_sql

Nothing else in the library imports this package.
"""
