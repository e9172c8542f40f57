"""Operators for preparing language-model training data.

Each module holds one operator over a corpus of documents, vectors or
conversations.  Operators take DataFrames and keep their own general interface;
:mod:`martkit.llm.jobs` applies them to whole tables.  Heavy text work runs in
Arrow batches on the executors, and intermediate tables are written under the
shared folder named by ``spark.checkpoint.dir``, so a lost executor costs only the
tasks it was running.
"""
