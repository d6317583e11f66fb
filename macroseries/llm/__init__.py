"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of Parquet tables (``documents``, ``pages``,
``embeddings``, ``benchmark``).
"""
