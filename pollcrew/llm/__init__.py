"""Text preprocessing for language models: crawl ingestion, cleaning, deduplication, mixing and tokenization.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library imports this package.
"""
