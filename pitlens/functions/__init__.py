"""Column-level helpers. Apart from the Avro codec, all are native Spark SQL expressions."""
