"""Reading landed tables, API responses and files; keyed stores and sinks."""
