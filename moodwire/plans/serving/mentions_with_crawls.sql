SELECT * FROM mentions JOIN gkg ON mention_identifier = document_identifier
