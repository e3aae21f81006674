"""searchgram: search-log analytics on Spark DataFrames.

The package turns the raw access-log events of a search site into

* an autocomplete model: the most frequent next words for every one- or
  two-word search prefix, built from word n-gram counts;
* trending searches: live search terms counted over sliding windows of log
  time and ranked per window, in batch or as a checkpointed stream;
* a day archive of the raw events and traffic reports over them.

Layout:

``functions``  column expressions (log-line decoding, search extraction,
               tokenizing, n-gram generation); all Spark built-ins.
``sources``    table, text-folder, stream and JDBC readers and writers.
``operators``  DataFrame -> DataFrame transforms, usable on batch input and,
               where Spark allows, on streams.
``plans``      end-to-end jobs and reports that read the tables of a folder.
``streaming``  Structured Streaming jobs: trending windows, archive, fan-out,
               running counts, de-duplication.
"""

__version__ = "0.1.0"
