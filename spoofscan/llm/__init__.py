"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

* ``quality_rules`` - text statistics and robust outlier rejection per language and source;
* ``language`` - language identification with bit-sliced Bloom filters of n-grams;
* ``simhash`` - near-duplicate groups from 64-bit fingerprints and BK-trees;
* ``mixing`` - document rates that bring topic shares to target weights;
* ``packing`` - best-fit packing of tokenised documents into fixed-length sequences;
* ``licenses`` - search for licence notices with a bounded number of edits;
* ``grading`` - ordinal regression on graded ratings;
* ``versions`` - set-difference fingerprints that name the paragraphs two versions differ in;
* ``token_files`` - flat token files with 64-bit offsets;
* ``warc`` - a content-addressed archive of web records;
* ``sentence_pieces`` - SentencePiece ids and texts, each distinct word segmented once;
* ``conversations`` - least-cost repair of conversations with lost or mislabelled turns;
* ``merkle`` - a digest tree over a table with a proof for every row.

``queries`` applies them to the tables of a data folder.  Rows may hold nulls in
any column, and input columns that an operator does not name never clash with
its results: it either drops them or carries them inside one ``doc`` struct.
"""
