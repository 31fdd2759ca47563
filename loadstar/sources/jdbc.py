"""Relational database sink and source over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000,
               properties: Mapping[str, str] | None = None, max_connections: int = 8) -> None:
    """Append ``df`` to ``table`` with multi-row inserts of ``batch_size`` rows.

    At most ``max_connections`` tasks write at once (each holds one
    connection), so a large cluster does not overwhelm the database.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("numPartitions", str(max_connections))
              .mode("append"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, query: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


# Column types used in CREATE TABLE statements, by Spark type name.
SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR(255)", "date": "DATE",
             "smallint": "SMALLINT", "double": "DOUBLE PRECISION", "boolean": "BOOLEAN"}


def _sql_type(data_type, column: str, max_lengths: Mapping[str, int]) -> str:
    name = data_type.simpleString()
    if name == "string":
        return f"VARCHAR({max_lengths.get(column, 255)})"
    if name.startswith("decimal"):
        return name.upper()
    return SQL_TYPES[name]


def _literal(value) -> str:
    return "'" + str(value).replace("'", "''") + "'" if isinstance(value, str) else str(value)


def create_table_statement(spec, schema) -> str:
    """CREATE TABLE text for a table spec: column types and lengths, NOT NULL
    columns, the primary key, unique keys, checks, foreign keys and defaults."""
    lines = []
    for field in schema.fields:
        column = f"{field.name} {_sql_type(field.dataType, field.name, spec.max_lengths)}"
        if field.name in spec.defaults:
            column += f" DEFAULT {_literal(spec.defaults[field.name])}"
        if field.name not in spec.nullable:
            column += " NOT NULL"
        lines.append(column)
    lines.append(f"PRIMARY KEY ({', '.join(spec.key)})")
    lines += [f"UNIQUE ({', '.join(key)})" for key in spec.unique]
    for check in spec.checks:
        if check.allowed is not None:
            rule = f"{check.column} IN ({', '.join(_literal(a) for a in check.allowed)})"
        else:
            rule = f"{check.column} {'>' if check.strict else '>='} {_literal(check.minimum)}"
        lines.append(f"CONSTRAINT {check.name} CHECK ({rule})")
    lines += [f"FOREIGN KEY ({', '.join(fk.columns)}) REFERENCES {fk.parent} ({', '.join(fk.parent_columns)})"
              for fk in spec.foreign_keys if fk.severity == "error"]
    return f"CREATE TABLE {spec.name} (\n  " + ",\n  ".join(lines) + "\n)"


def ensure_tables(spark: SparkSession, url: str, statements: Mapping[str, str],
                  properties: Mapping[str, str] | None = None) -> None:
    """Run each CREATE TABLE statement whose table does not exist yet, from the
    Spark driver over one JDBC connection (metadata only; no rows move)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = connection.getMetaData()
        for table, statement in statements.items():
            found = False
            for candidate in (table, table.upper()):
                result = meta.getTables(None, None, candidate, None)
                found = found or result.next()
                result.close()
            if not found:
                cursor = connection.createStatement()
                cursor.executeUpdate(statement)
                cursor.close()
    finally:
        connection.close()


def append_new_rows(df: DataFrame, url: str, table: str, key, batch_size: int,
                    properties: Mapping[str, str] | None = None) -> None:
    """Append the rows whose key the database table does not hold yet, so a
    stopped load can be started again without duplicates. The stored keys are
    read back through Spark's JDBC reader and anti-joined."""
    stored = read_jdbc(df.sparkSession, url, f"SELECT {', '.join(key)} FROM {table}", properties)
    stored = stored.toDF(*key)
    fresh = df.join(stored, [df[k].eqNullSafe(stored[k]) for k in key], "left_anti")
    write_jdbc(fresh, url, table, batch_size, properties)
