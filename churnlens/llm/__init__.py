"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with a document key and a text, and works on whole texts. Modules that need
Python (scans, tokenizers, sketches) run it in Arrow batches inside Spark tasks; the others are DataFrame
expressions only. Shared rules: a NULL text counts as empty, extra columns of the input are ignored, and
repeated rows give repeated results unless an operator says otherwise.
"""
