"""Whole-table operators built from DataFrame transformations: validation, totals, the branch register,
word statistics, index documents, data-quality reports, entity links, geo clusters and ordered scans."""
