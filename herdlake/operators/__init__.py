"""Generic DataFrame operators, independent of the immunization domain."""
