"""Column functions built from Spark built-ins: parsing checks, text rendering, URL codecs,
word splitting and the geometric mean."""
