"""Layer builders: read a landing folder and return each layer's tables."""
