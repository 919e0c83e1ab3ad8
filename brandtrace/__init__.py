"""Merchant recognition on card-payment narratives, built on Spark.

The library turns raw card transactions into a merchant text classifier:
narratives are cleaned of dates, times, prices and card masks, labelled with
their merchant, rebalanced per merchant, split into training and validation
sets, exported as labelled text, and used to train, save, apply and evaluate
a distributed classifier.

Modules:

* ``sources``    table readers with declared schemas, sinks, catalog registration
* ``functions``  column expressions: narrative cleaning, labels, randomness
* ``operators``  DataFrame -> DataFrame building blocks (sampling, ranking, ...)
* ``classify``   text features, naive Bayes and softmax classifiers, persistence
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of ingest, dedupe and scoring
"""

__all__ = ["session"]
