"""Jobs that wire the operators to a landing folder and the layer tables."""
