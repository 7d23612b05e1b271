"""marketlake: a Spark-native bronze/silver/gold lake for marketplace order data.

The package ingests order exports (CSV files listed in a manifest, a relational
payments table and a document collection of category translations), cleans them,
derives delivery lead times and delays, denormalises everything into one wide
silver table and publishes it to a gold serving layer.  Around that pipeline it
offers the reports, data-quality checks and streaming jobs a data team runs on
the same tables.

Everything is plain functions from DataFrames to DataFrames; I/O sits at the
edges and takes its locations as arguments.
"""

__version__ = "0.1.0"
