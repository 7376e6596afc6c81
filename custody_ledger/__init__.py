"""Turn repeated captures of public custody booking pages into queryable history on Spark."""

__version__ = "0.2.0"
