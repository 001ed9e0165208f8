"""Column expressions for dates, money and reproducible random draws; all run inside the JVM."""
