"""Operators that prepare text for language-model training.

Each module holds one operator and its query of ``(spark, input_folder)``;
``textbatch`` and ``bitmap`` are shared helpers.
"""
