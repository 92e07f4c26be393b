"""An annotation task: what the model is told, which fields it returns, and what
an event looks like when the call fails.

The default task is the tabletop assistant: classify each transcribed sentence
as a game event or chatter, and extract who acted, what happened, any dice roll,
the danger for the party and one hint for the game master.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

# What each field of the answer holds, in Italian since sessions are recorded in Italian.
FIELD_GUIDE = {
    "is_game_event": "true se la frase cambia qualcosa nella partita, false se al tavolo si parla d'altro",
    "character": "nome del personaggio coinvolto; stringa vuota se manca",
    "action": "una riga breve su ciò che succede",
    "roll": "risultato intero del dado annunciato; null se nessuno lo dice",
    "roll_type": "attack, skill, saving_throw, damage oppure other",
    "party_risk": "low, medium o high, secondo quanto rischia il gruppo in questo momento",
    "dm_hint": "un'idea che il narratore può usare subito, in una frase",
}

TABLETOP_INSTRUCTIONS = "\n".join(
    [
        "Annoti in tempo reale la trascrizione di una partita di ruolo.",
        "Il testo arriva dal riconoscimento vocale ed è pieno di errori: ricostruisci il senso "
        "dalle frasi precedenti e lascia vuoto ciò che resta dubbio.",
        "Restituisci un solo oggetto JSON, senza altro testo, con queste chiavi:",
        *(f"- {name}: {guide}" for name, guide in FIELD_GUIDE.items()),
    ]
)

# Fixed lines of the user message: context header, sentence header, closing reminder.
CONTEXT_PREFIX = "Ultime frasi: "
SENTENCE_PREFIX = 'Nuova frase: "'
SENTENCE_SUFFIX = '"'
CLOSING_LINE = "Rispondi solo con il JSON."

# Annotation used when the model call or its reply fails, so the event survives.
FALLBACK_HINT = "(suggerimento non disponibile)"


@dataclass(frozen=True)
class Task:
    """Instructions, output fields with their defaults for missing keys, the
    verdict field, and the fallback annotation."""

    instructions: str = TABLETOP_INSTRUCTIONS
    verdict_field: str = "is_game_event"
    defaults: dict = field(
        default_factory=lambda: {
            "character": "",
            "action": "",
            "roll": None,
            "roll_type": "other",
            "party_risk": "unknown",
            "dm_hint": "",
        }
    )
    fallback_action_chars: int = 60
    fallback: dict = field(
        default_factory=lambda: {
            "character": "",
            "roll": None,
            "roll_type": "other",
            "party_risk": "unknown",
            "dm_hint": FALLBACK_HINT,
        }
    )

    def user_message(self, context: list[dict], text: str) -> str:
        """Three lines: recent context as compact JSON, the new sentence, a reminder."""
        context_json = json.dumps(
            [{"t": c.get("t"), "text": c.get("text")} for c in context],
            ensure_ascii=False,
            separators=(",", ":"),
        )
        return "\n".join(
            [CONTEXT_PREFIX + context_json, SENTENCE_PREFIX + text + SENTENCE_SUFFIX, CLOSING_LINE]
        )

    def fallback_annotation(self, text: str) -> dict:
        values = dict(self.fallback)
        values["action"] = text[: self.fallback_action_chars]
        return values


TABLETOP = Task()
