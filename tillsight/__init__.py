"""Customer-segmentation analytics for retail loyalty data, built on Spark.

The package turns raw point-of-sale lines, card records and versioned product,
category and store dimensions into a transaction mart, customer features,
k-means segments and segment profile reports.  Every operator takes and
returns Spark DataFrames; the work runs on the cluster, not the driver.

Layout:
    sources     declared schemas, table readers, sinks and work folders
    functions   column expressions (cleaning, buckets, labels, tags)
    operators   DataFrame -> DataFrame building blocks (mart, profiles, ...)
    plans       whole jobs over a folder of tables (what a scheduler calls)
    streaming   incremental maintenance of marts from a stream of lines
"""

__version__ = "0.1.0"
