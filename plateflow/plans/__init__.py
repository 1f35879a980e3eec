"""Jobs over a table directory: each reads the tables it needs, composes the operators and returns a DataFrame.

Every job takes ``(spark, base_dir, **parameters)``; parameters default to the values the streaming
analyses use.
"""
