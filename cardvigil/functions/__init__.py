"""Column expressions shared by all jobs. They all run in the JVM, without Python UDFs."""
