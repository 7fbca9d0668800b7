"""Domain-agnostic DataFrame operators that return exact results even under heavy key skew."""
