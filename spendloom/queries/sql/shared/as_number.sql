-- Follows a one-element list of text, and gives that element's number.
.list_transform(lambda cell: {{number}})[1]
