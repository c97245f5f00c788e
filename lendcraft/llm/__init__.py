"""Training-data operators over text corpora, web pages, conversations and embeddings.

Nothing outside this package imports it. Each module holds one operator with its
own general interface; ``queries`` applies the operators to whole tables.
"""
