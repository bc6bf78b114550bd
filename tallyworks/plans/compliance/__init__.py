"""Check whether a care agency's clients have the documents their programs require."""
