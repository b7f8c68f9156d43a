"""Model workflows on MLlib: seeded splits, scaling, classifiers, metrics."""
