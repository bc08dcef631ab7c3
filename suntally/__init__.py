"""Solar-inverter and smart-meter analytics for a fleet of homes, on Apache Spark."""

__version__ = "0.1.0"
