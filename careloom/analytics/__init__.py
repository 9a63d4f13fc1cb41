"""Programme analytics beyond the routine reports."""
