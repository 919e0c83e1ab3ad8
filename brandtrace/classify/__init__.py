"""Text features and merchant classifiers (naive Bayes tables, MLlib softmax)."""
