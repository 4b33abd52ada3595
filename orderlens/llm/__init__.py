"""Operations that turn raw crawled text into training data for language models.

Each module holds one operation as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to the tables of a data folder.
"""
