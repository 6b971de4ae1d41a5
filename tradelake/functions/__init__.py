"""Column expressions: parsing, hashing, labels and money arithmetic.

Everything here is a built-in Spark expression (JVM side, whole-stage codegen
where Spark supports it), except the Unicode name key, which is an
Arrow-batched pandas UDF applied to distinct names only.
"""
