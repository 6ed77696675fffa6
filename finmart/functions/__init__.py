"""Column expressions shared by the models and reports. All use Spark SQL built-ins rather than UDFs."""
