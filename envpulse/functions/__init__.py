"""Column expressions shared by the envpulse operators (all JVM-side)."""
