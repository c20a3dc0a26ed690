"""Spark jobs for bank-branch deposit files, a live text feed and a deposits search index.

The package is a set of ``DataFrame -> DataFrame`` building blocks made of built-in
Column expressions, so one transform serves batch and Structured Streaming:

* ``sources``   read deposit lines, CSV files, text feeds and stored index documents;
* ``functions`` column expressions: the two branch-line parsers, word tokens, text rendering;
* ``operators`` whole-table operators: validation, city totals, the branch register,
  word statistics, index-document handling, data-quality reports and sketches;
* ``sinks``     text, console and bulk-index delivery;
* ``streaming`` the streaming jobs (windowed totals, running word count, landing);
* ``plans``     the batch jobs and the named queries that compose everything above.
"""

__all__ = ["schema"]
