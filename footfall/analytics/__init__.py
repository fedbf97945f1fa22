"""Access log reports on company popularity, documents, visitors and traffic."""
