"""Generic DataFrame operators, independent of the trip and payment schemas; column names are passed as arguments."""
