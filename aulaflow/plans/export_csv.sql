-- What the CSV round trip must give back: the messages unchanged.
SELECT id, subject, content FROM mail_message
