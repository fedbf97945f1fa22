"""Query planning: time ranges and the selection of stored cells that cover them."""
