"""postlens: sentiment and entity analysis of forum posts on Spark.

Posts are read from month-sharded tables, SQL queries or JSON message
streams; each post gets a lexicon sentiment score and magnitude, the
gazetteer entities it mentions (with salience, sentiment and knowledge-base
links), and results are written as nested rows with a record of every
rejected input.  Everything runs as DataFrame operations so Catalyst plans
the work; lookups against the lexicon, negators, stop words and gazetteer are
broadcast hash joins behind a row-count check.
"""

__version__ = "0.1.0"
