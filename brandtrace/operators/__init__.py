"""DataFrame -> DataFrame building blocks: classes, sampling, ranking, reports."""
