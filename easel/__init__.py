"""easel: turn painting inventory sheets and photo folder trees into a storefront catalog on Spark.

Every public function takes and returns DataFrames (or a SparkSession and paths for whole jobs);
the heavy lifting is expressed with built-in Spark SQL expressions so Catalyst can prune columns,
push filters into the Parquet scans and keep the work inside whole-stage code generation.

Subpackages:

* ``sources``   -- table readers with fixed schemas, raw sheet CSV and image file readers.
* ``sinks``     -- snapshot, index and import-sheet writers.
* ``functions`` -- column expressions: slugs, description fields, HTML bodies, title case,
  transliteration and image paths.
* ``operators`` -- DataFrame-to-DataFrame building blocks: products, tags, headers, the folder
  tree, images, store synchronisation, export layout, collections and analytics.
* ``plans``     -- whole jobs over a folder of tables, one function per named job.
* ``streaming`` -- Structured Streaming versions of the listing, the sync plan and upload counts.
"""

__version__ = "0.1.0"
