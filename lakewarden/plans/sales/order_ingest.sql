SELECT * FROM {{validated_messages}}
