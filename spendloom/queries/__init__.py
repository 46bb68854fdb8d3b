"""Named entry points for all jobs and reports, each taking a Spark session and a data directory.

The data directory contains the input tables as ``<name>.parquet``:

* ``spend_raw``, ``spend_bronze``, ``spend_history``: extracts in the three header layouts;
* ``spend_revisions``: budget lines republished after the bronze extract;
* ``csv_records``: downloaded CSV files as a record table, with the layouts under ``v1/`` and ``v2/``;
* ``dictionary_lines``: the publisher's data dictionary;
* ``catalog_responses``, ``landing_listing``: logged catalog responses and the download directory listing.

Jobs that write tables also take ``out_dir``, the warehouse root, which defaults to a new directory
under ``spark.checkpoint.dir``. Very wide results are returned with their amounts or labels packed
into one array; the stored tables keep them as separate columns.
"""
