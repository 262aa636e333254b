"""Tempered multinomial naive Bayes, cross-validated for any number of candidates in one pass.

The model consists only of counts. These are aggregated once by fold, class and feature, after which
any candidate can be fitted by summing the counts of its training folds.

The counts grow with the feature matrix, so they remain a distributed table. Rows are partitioned
into shards, each shard is joined to the counts of only the features it contains, and a task scores
the shard's rows. Counts for a feature shared by all devices are therefore shuffled once per shard
rather than once per device.
"""
